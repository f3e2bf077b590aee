WITH
-- include: _readmission_features
SELECT * FROM rf
