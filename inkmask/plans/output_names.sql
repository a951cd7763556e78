-- Each file's output name, and how many files share it (DuckDB).
WITH named AS (
    SELECT path,
           'out/' || regexp_replace(split_part(path, '/', -1), '(?s)^(.+)\.[^.]+$', '\1') || '.censored' AS out_path
    FROM mail_files
)
SELECT path, out_path, count(*) OVER (PARTITION BY out_path) AS n_sharing FROM named
