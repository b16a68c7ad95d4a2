-- uses: stay_features
SELECT * FROM stay_features WHERE species IN ('Cat', 'Dog')
