WITH records AS {{clean_records}},
usual AS (
    SELECT postcode, district AS usual_district, voivodship AS usual_voivodship, count(*) AS votes
    FROM records
    WHERE district || voivodship IS NOT NULL
    GROUP BY postcode, district, voivodship
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY votes DESC, district, voivodship) = 1
)
SELECT source, id, postcode, district, voivodship, usual_district, usual_voivodship, votes,
       if(district <> usual_district OR voivodship <> usual_voivodship, 'conflict', 'filled') AS finding
FROM records JOIN usual USING (postcode)
WHERE district IS DISTINCT FROM usual_district OR voivodship IS DISTINCT FROM usual_voivodship
