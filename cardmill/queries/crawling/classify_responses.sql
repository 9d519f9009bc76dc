SELECT response_id, nm_id, source, attempt, outcome FROM {{judged_responses}}
