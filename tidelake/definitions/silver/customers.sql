-- Customers with their linked channels and points balance.
SELECT idcliente AS idcustomer,
       flemail AS hasemail,
       fltwitch AS usestwitch,
       flyoutube AS usesyoutube,
       flbluesky AS usesbluesky,
       flinstagram AS hasinstagram,
       qtdepontos AS amountpoints,
       dtcriacao AS datecreate,
       dtatualizacao AS dateupdate
FROM clientes
