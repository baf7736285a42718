SELECT unnest([17339, 17341, 14845, 18066, 1450, 1451, 14691, 8553, 8574, 8572]) AS nclp
