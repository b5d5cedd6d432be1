WITH RECURSIVE {{split}}
SELECT * FROM split
