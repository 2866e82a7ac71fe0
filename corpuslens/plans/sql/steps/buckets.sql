-- Each term's MurmurHash3 (x86, 32 bits, seed 42) modulo 40,000. Follows the text steps.
, scrambled AS (
    SELECT term,
           range(0, length(term) + 1, 4)
               .list_transform(lambda i: ascii(term[i + 1])::HUGEINT + ascii(term[i + 2]) * 256
                   + ascii(term[i + 3]) * 65536 + ascii(term[i + 4]) * 16777216)
               .list_transform(lambda k: k * 3432918353 % 4294967296)
               .list_transform(lambda k: ((k << 15) + (k >> 17)) * 461845907 % 4294967296) AS blocks
    FROM (SELECT DISTINCT term FROM term_uses)
),
mixed AS (
    SELECT term,
           list_reduce(
               list_prepend(42::HUGEINT, blocks[:-2]),
               lambda h, k: (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
           ) AS body,
           xor(xor(body, blocks[-1]), length(term)) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16) AS unsigned_hash,
           unsigned_hash - (unsigned_hash >> 31) * 4294967296 AS signed_hash
    FROM scrambled
),
bucket_uses AS (
    SELECT row_id, term, ((signed_hash % 40000 + 40000) % 40000)::INT AS bucket
    FROM term_uses JOIN mixed USING (term)
),
all_buckets AS (
    SELECT range::INT AS bucket FROM range(40000)
)
