WITH
-- include: _advanced_code
SELECT * FROM adv
