SELECT * FROM norm
