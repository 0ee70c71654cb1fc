-- Every instrument's label before it is word-wrapped.
SELECT instrument_id, concat_ws('     ', instrument_name, status) AS label FROM instruments
