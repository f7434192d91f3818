-- The form of both sides of every played match of the archive.
WITH matches AS {{_played}}, sides AS {{_log}}
SELECT * FROM {{_form}}
