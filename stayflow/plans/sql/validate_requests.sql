WITH
-- include: _requests
SELECT request_id, status, error FROM val
