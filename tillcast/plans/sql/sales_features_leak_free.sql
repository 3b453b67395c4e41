-- uses: past_only_features
SELECT * EXCLUDE (place) FROM past_only_features WHERE place > 30
