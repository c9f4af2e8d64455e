-- The cleaned new snapshot, as the staged files read it back.
SELECT * FROM clean_latest
