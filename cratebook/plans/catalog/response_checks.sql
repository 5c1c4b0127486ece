SELECT response_id, link, verdict, key_count FROM ${checked_responses}
