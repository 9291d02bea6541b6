SELECT log, line_id, line, reason FROM rejects
