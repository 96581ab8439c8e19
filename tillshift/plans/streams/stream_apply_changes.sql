WITH usable AS (
    SELECT * REPLACE (if(segment = 'null', 'Unknown', segment) AS segment), change_type = 'delete' AS is_deleted
    FROM dated_changes
    WHERE week_date IS NOT NULL AND change_type IN ('upsert', 'delete')
)
SELECT week_date, region, platform, segment, customer_type, change_id, is_deleted,
    if(is_deleted, NULL, transactions) AS transactions, if(is_deleted, NULL, sales) AS sales
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY week_date, region, platform, segment, customer_type ORDER BY changed_at DESC, change_id DESC
) = 1
