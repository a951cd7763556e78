-- The addresses and names that chains of From and X-From lines connect (DuckDB).
WITH RECURSIVE headers AS (
    SELECT split_part(chr(10) || text, chr(10) || chr(10), 1) AS header FROM emails
), links AS (
    SELECT DISTINCT lower(trim(regexp_extract(header, '\nFrom:(.*)', 1), ' ' || chr(9))) AS address,
                    lower(trim(regexp_extract(header, '\nX-From:(.*)', 1), ' ' || chr(9))) AS name
    FROM headers WHERE address <> '' AND name <> ''
), reachable(address, origin) AS (
    SELECT address, address FROM links
    UNION
    SELECT other.address, origin
    FROM reachable JOIN links AS own USING (address) JOIN links AS other ON own.name = other.name
    WHERE origin < other.address
), aliases AS (
    SELECT 'address' AS kind, address AS alias, min(origin) AS group_address FROM reachable GROUP BY address
    UNION ALL
    SELECT 'name', name, min(origin) FROM reachable JOIN links USING (address) GROUP BY name
)
SELECT *, count(*) OVER (PARTITION BY group_address) AS group_size FROM aliases
