-- Transactions that earn points, or spend them if the amount is negative.
SELECT idtransacao AS idtransaction,
       idcliente AS idcustomer,
       dtcriacao AS datecreate,
       qtdepontos AS amountpoints,
       descsistemaorigem AS systemoccurredtransaction
FROM transacoes
