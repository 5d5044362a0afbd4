-- The zones that stand for a real place.
SELECT * FROM zone_lookup WHERE borough <> 'Unknown'
