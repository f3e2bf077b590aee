WITH
-- include: _los_features_code
SELECT * FROM feat
