-- Product lines with their quantities, but without their value.
SELECT idtransacaoproduto AS idproducttransaction,
       idtransacao AS idtransaction,
       idproduto AS idproduct,
       qtdeproduto AS amountproduct
FROM transacao_produto
