-- uses: local_features, window_treatments
SELECT
    state, date,
    CASE WHEN local_month = '2026-08' THEN 'oot' ELSE 'train' END AS dataset_role,
    CASE WHEN local_month = '2026-08' THEN 'oot_test_wind_energy_2026_08'
         ELSE strftime(train_start, 'train_wind_energy_%Y_%m_expanding_up_to_2026_08')
    END AS dataset_label,
    target_fc
FROM local_features JOIN window_treatments USING (state)
WHERE treatment = 'expanding' AND status = 'OK' AND target_fc IS NOT NULL
    AND local_month <= '2026-08'
