-- uses: fired_alarms
SELECT rule_name, window_start, window_end, match_count FROM fired_alarms
