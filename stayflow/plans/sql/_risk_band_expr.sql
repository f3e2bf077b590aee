CASE WHEN saps_ii_score > -1 AND saps_ii_score <= 15 THEN 'Low (0-15)'
     WHEN saps_ii_score > 15 AND saps_ii_score <= 30 THEN 'Medium (16-30)'
     WHEN saps_ii_score > 30 AND saps_ii_score <= 100 THEN 'High (>30)' END
