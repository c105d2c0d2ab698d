-- Customers who can be sent an offer: they have an e-mail address and points to spend.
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
WHERE flemail = 1 AND qtdepontos > 0
