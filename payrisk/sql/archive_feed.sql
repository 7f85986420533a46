-- Every raw feed message keyed by ingest date.
SELECT message_id, CAST(received_at AS DATE) AS ingest_date, received_at, payload FROM feed_messages
