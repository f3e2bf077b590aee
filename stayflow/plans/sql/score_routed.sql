WITH
-- include: _scored
SELECT * FROM scored
