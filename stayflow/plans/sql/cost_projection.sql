WITH
-- include: _costs
SELECT * FROM cp
