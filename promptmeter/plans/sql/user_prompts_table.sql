SELECT log_id, prompt_length FROM prompts
