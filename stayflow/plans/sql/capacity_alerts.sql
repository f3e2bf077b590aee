WITH
-- include: _costs
SELECT * FROM alerts
