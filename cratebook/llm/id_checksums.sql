-- The CRC-32 of each doc_id as text, worked out bit by bit. 3988292384 is its reversed polynomial.
SELECT doc_id, xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda state, next_bit: xor(state >> 1, 3988292384 * (xor(state, next_bit) & 1)),
    4294967295)) AS crc
FROM (SELECT DISTINCT doc_id FROM documents)
