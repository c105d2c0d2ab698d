-- Balances under an id without padding or capitals. Different bronze ids can share a tidy one.
SELECT translate(trim(idcliente), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS idcustomer,
       qtdepontos AS amountpoints
FROM clientes
