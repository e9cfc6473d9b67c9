-- Why a checked record refuses its run, or null.
CASE WHEN storable OR NOT valid THEN NULL
     WHEN day IS NULL THEN 'not a YYYY-MM-DD date: ' || coalesce(reading_date, 'null')
     WHEN high IS NULL OR low IS NULL OR mean IS NULL OR rain IS NULL
         THEN 'measure too large: ' || coalesce(city_name, 'null') || ' ' || reading_date
     ELSE 'unknown city: ' || coalesce(city_name, 'null') END
