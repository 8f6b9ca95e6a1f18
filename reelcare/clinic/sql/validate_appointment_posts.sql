WITH
-- include clinic/checked_appointment_posts
SELECT seq, codes = '' AS valid, codes AS errors
FROM (SELECT seq, if(errors = '' AND live AND held, 'slot_taken', errors) AS codes FROM checked)
