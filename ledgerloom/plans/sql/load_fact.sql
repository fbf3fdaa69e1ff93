-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact
SELECT * FROM fact
