SELECT * FROM returns
