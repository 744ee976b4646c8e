-- Raw readings of sites present in the register, each reading once whatever the register holds.
SELECT * FROM site_loads l WHERE EXISTS (SELECT 1 FROM sites s WHERE s.site_id = l.site_id)
