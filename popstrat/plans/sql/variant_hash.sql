WITH ids AS (
  SELECT DISTINCT contig, start_pos, end_pos, contig || ':' || start_pos || ':' || end_pos AS variant_id FROM genotypes
),
hashed AS (
  SELECT contig, start_pos, end_pos, variant_id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS variant_hash
  FROM (SELECT *, list_reduce(list_transform(string_split(variant_id, ''), lambda c: ord(c)::BIGINT),
                      lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS h FROM ids)
)
SELECT contig, start_pos, end_pos, variant_id, variant_hash FROM hashed
