-- The predictions of each state's scorable champion.
-- uses: model_predictions, champion_lookup
SELECT * FROM model_predictions JOIN champion_lookup USING (state, version)
