"""Jobs that send requests, decode and grade the responses, and update results incrementally."""
