WITH
-- include: _census
SELECT * FROM census
