-- The cells and months of the raw files with dry matter above 0.
SELECT * FROM unsplit_dry_matter WHERE folder = 'data_raw' AND dm > 0
