-- Accounts grouped by chains of shared emails and phone numbers.
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT id, 'email' AS kind, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz') AS value
        FROM bronze_users
        UNION
        SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM bronze_users
    ) WHERE id IS NOT NULL AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT a.id AS here, b.id AS there FROM contacts a JOIN contacts b USING (kind, value)
), reached(id, other) AS (
    SELECT id, id FROM bronze_users WHERE id IS NOT NULL
    UNION
    SELECT id, there FROM reached JOIN links ON here = other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
