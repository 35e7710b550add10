-- Each user's newest profile with the address of the same batch, cleaned.
WITH profiles AS (
    SELECT * FROM bronze_users WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        batch_id DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
        maidenname DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
        email DESC NULLS LAST, phone DESC NULLS LAST, username DESC NULLS LAST,
        birthdate DESC NULLS LAST, image DESC NULLS LAST, bloodgroup DESC NULLS LAST,
        height DESC NULLS LAST, weight DESC NULLS LAST, eyecolor DESC NULLS LAST) = 1
), homes AS (
    SELECT * FROM bronze_user_address WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, batch_id ORDER BY
        address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
        statecode DESC NULLS LAST, postalcode DESC NULLS LAST, latitude DESC NULLS LAST,
        longitude DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT id,
       nullif(trim(firstname, ' '), '') AS firstname,
       nullif(trim(lastname, ' '), '') AS lastname,
       nullif(trim(maidenname, ' '), '') AS maidenname,
       age,
       nullif(trim(gender, ' '), '') AS gender,
       nullif(trim(email, ' '), '') AS email,
       nullif(trim(phone, ' '), '') AS phone,
       nullif(trim(username, ' '), '') AS username,
       CASE WHEN regexp_full_match(birthdate, ' *\d{4}-\d\d?-\d\d? *')
                 AND NOT contains(birthdate, '0000')
            THEN TRY_CAST(trim(birthdate, ' ') AS DATE) END AS birthdate,
       nullif(trim(image, ' '), '') AS image,
       nullif(trim(bloodgroup, ' '), '') AS bloodgroup,
       height,
       weight,
       nullif(trim(eyecolor, ' '), '') AS eyecolor,
       nullif(trim(address, ' '), '') AS address,
       nullif(trim(city, ' '), '') AS city,
       nullif(trim(state, ' '), '') AS state,
       nullif(trim(statecode, ' '), '') AS statecode,
       nullif(trim(postalcode, ' '), '') AS postalcode,
       latitude,
       longitude,
       nullif(trim(country, ' '), '') AS country,
       profiles.batch_id
FROM profiles LEFT JOIN homes ON user_id = id AND homes.batch_id = profiles.batch_id
