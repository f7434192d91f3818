SELECT request_id, status, len(objects)::INT AS records FROM {{_request_bodies}}
