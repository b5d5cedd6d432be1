WITH {{snapshot}}
SELECT * FROM snapshot
