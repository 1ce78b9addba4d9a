-- use: messages
SELECT topic, "partition", "offset", error AS reason FROM hdr WHERE error IS NOT NULL
