WITH
-- include: _intervals
SELECT * FROM iv
