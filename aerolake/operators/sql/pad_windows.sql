-- Requested windows widened by each configured source's padding.
SELECT p.payload_id, p.requested_start - c.request_padding_days AS padded_start,
       p.requested_end + c.request_padding_days AS padded_end
FROM feed_payloads p JOIN source_config c USING (source_key)
