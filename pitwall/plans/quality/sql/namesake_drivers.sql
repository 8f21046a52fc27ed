WITH named AS (
    SELECT DISTINCT driverid AS driver_id, name.forename || ' ' || name.surname AS full_name
    FROM drivers
)
SELECT *, min(driver_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       count(*) OVER (PARTITION BY full_name) AS exact_matches
FROM named
WHERE full_name IS NOT NULL
WINDOW alike AS (
    PARTITION BY regexp_replace(trim(lower(nfc_normalize(full_name)), ' '), ' +', ' ', 'g')
)
QUALIFY group_size > 1
