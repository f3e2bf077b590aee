WITH
-- include: _forecast
SELECT * EXCLUDE (scenario) FROM fc WHERE scenario = 'Base Case'
