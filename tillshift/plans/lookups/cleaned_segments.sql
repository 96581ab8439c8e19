SELECT raw_segment, code.segment
FROM weekly_sales AS raw JOIN segment_codes AS code ON raw.segment IS NOT DISTINCT FROM code.raw_segment
