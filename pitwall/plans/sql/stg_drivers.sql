SELECT md5(coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS driver_surrogate_key,
       driverId AS driver_id,
       trim(driverRef, ' ') AS driver_reference,
       CAST(TRY_CAST(trim(number, ' ') AS DECIMAL(3, 0)) AS INTEGER) AS driver_number,
       trim(code, ' ') AS driver_code,
       trim(forename, ' ') AS driver_forename,
       trim(surname, ' ') AS driver_surname,
       CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS date_of_birth,
       trim(nationality, ' ') AS driver_nationality,
       ingestion_timestamp
FROM drivers
