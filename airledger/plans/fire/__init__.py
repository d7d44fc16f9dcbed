"""Jobs that convert monthly fire rasters to emissions by country, with related audits and statistics."""
