-- The product lines of transactions; the value is in points per unit.
SELECT idtransacaoproduto AS idproducttransaction,
       idtransacao AS idtransaction,
       idproduto AS idproduct,
       qtdeproduto AS amountproduct,
       vlproduto AS valueproduct
FROM transacao_produto
