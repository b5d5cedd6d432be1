WITH RECURSIVE {{panel}}
SELECT * FROM panel
