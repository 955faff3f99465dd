-- After loading every file: one row per distinct valid event id.
SELECT DISTINCT * FROM stg_website_events
