SELECT * FROM (VALUES (0::BIGINT, 'New Session'), (1::BIGINT, 'Repeat Session'))
    AS t(is_repeat_session, session_type)
