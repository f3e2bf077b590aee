CAST(('0x' || substr(md5('42:' || CAST(hadm_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0
