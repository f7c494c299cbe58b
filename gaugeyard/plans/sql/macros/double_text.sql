CASE
    WHEN isnan($argument) THEN 'NaN'
    WHEN isinf($argument) THEN replace($argument::VARCHAR, 'inf', 'Infinity')
    WHEN abs($argument) >= 1e-6 AND abs($argument) < 1e-3
        THEN rtrim($argument::VARCHAR::DECIMAL(38, 30)::VARCHAR, '0')
    WHEN abs($argument) >= 1e16 AND abs($argument) < 1e21
        THEN $argument::VARCHAR::DECIMAL(38, 0)::VARCHAR
    ELSE replace(regexp_replace($argument::VARCHAR, '\.0$', ''), 'e-0', 'e-')
END
