WITH founders_files AS (
    SELECT * FROM landing_files WHERE regexp_matches(file_path, '^data/distribuidor_[1-5]/')
), first_run AS (
    WITH landing_files AS (SELECT * FROM founders_files)
    SELECT table_name, row_count AS first_row_count FROM ${rebuild_all}
)
SELECT * FROM first_run JOIN ${rebuild_all} USING (table_name)
