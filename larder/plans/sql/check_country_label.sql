SELECT country_sk, country_code FROM dim_country WHERE strip_accents(lower(country_code)) = strip_accents(lower('haïti'))
