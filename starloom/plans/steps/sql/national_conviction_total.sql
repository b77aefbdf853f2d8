SELECT sum(osservazione)::BIGINT AS total FROM ${national_convictions}
