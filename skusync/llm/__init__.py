"""Operations for preparing language-model training data from text, pages, vectors and chats."""
