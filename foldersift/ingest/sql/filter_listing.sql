-- uses: recent_sightings
SELECT fetch_id, pos, id, name, modified_time FROM recent_sightings
