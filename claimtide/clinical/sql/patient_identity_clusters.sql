WITH RECURSIVE people AS (
    SELECT
        patient_id AS id, nullif(date_of_birth, DATE '1900-01-01') AS born,
        upper(replace(patient_name, ' ', '')) AS name, upper(replace(member_number, ' ', '')) AS card
    FROM {current_patients}
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM people a JOIN people b USING (born)
    WHERE (a.name = b.name AND a.name <> '') OR (a.card = b.card AND a.card NOT IN ('', 'UNKNOWN'))
), reached (id, peer) AS (
    SELECT id, id FROM people
    UNION
    SELECT id, other FROM reached JOIN links ON one = peer
)
SELECT id::VARCHAR AS patient_id, min(peer)::VARCHAR AS master_patient_id, count(*) AS cluster_size
FROM reached
GROUP BY id
