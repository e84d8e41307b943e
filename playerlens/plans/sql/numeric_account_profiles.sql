-- Profile rows whose account id is only digits and dots.
SELECT * FROM player_profiles WHERE regexp_full_match(account_id, '[0-9.]+')
