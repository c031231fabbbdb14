SELECT * FROM risk_scores WHERE sepsislabel IS NOT NULL AND score IS NOT NULL
